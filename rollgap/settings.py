"""Configuration shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import TYPE_CHECKING

if TYPE_CHECKING:
    from rollgap.sources.service import ServiceConfig


@dataclass(frozen=True)
class Settings:
    """Input and output locations, matching rules and thresholds for a job.

    Attributes:
        out_dir: Directory for stored tables and lookup caches. Defaults to a new one under ``spark.checkpoint.dir``.
        resume: Reuse the tables in ``out_dir`` from the last run with the same inputs and parameters.
        address_files: Directory of CSV files to read instead of the ``address_points`` table.
        voter_files: Directory of tab-separated files to read instead of the ``voter_records`` table.
        service: Live address service to query instead of the ``postal_directory`` table.
        rules: Name of the rule set that builds address and voter keys.
        districts: Districts covered by the voter files.
        cutoff: Minimum similarity for an address to be a match candidate for a voter.
        threshold: Minimum similarity for the best candidate to be accepted.
        keep_rejected_claims: Repeat an unmatched address for each voter record whose match to it was rejected.
        mask_metres: An address within this distance of a geolocated voter is treated as that voter's home.
        min_cluster_size: Minimum number of homes in a cluster.
        large_cluster: Clusters with more homes than this are reported as large.
        heat_map: Whether to build the heat map at the end of the full pipeline.
        grid_rows: Number of heat-map cells from south to north.
        grid_cols: Number of heat-map cells from west to east.
        smoothing: Standard deviation of the heat map's blur, in cells.
    """

    out_dir: str | None = None
    resume: bool = False
    address_files: str | None = None
    voter_files: str | None = None
    service: ServiceConfig | None = field(default=None, repr=False)
    rules: str = "default"
    districts: tuple[str, ...] = ("4810", "4821", "4825")
    cutoff: float = 0.6
    threshold: float = 0.867
    keep_rejected_claims: bool = False
    mask_metres: float = 10.0
    min_cluster_size: int = 10
    large_cluster: int = 80
    heat_map: bool = True
    grid_rows: int = 1000
    grid_cols: int = 1500
    smoothing: float = 1.5

    def __post_init__(self) -> None:
        if not (0 <= self.cutoff <= 1 and 0 < self.threshold <= 1):
            raise ValueError("cutoff must be within [0, 1] and threshold within (0, 1]")
        if self.mask_metres < 0 or self.smoothing < 0:
            raise ValueError("mask_metres and smoothing must not be negative")
        if self.min_cluster_size < 2:
            raise ValueError("min_cluster_size must be at least 2")
        if min(self.grid_rows, self.grid_cols) < 1:
            raise ValueError("the heat map needs at least one row and one column")


DEFAULTS = Settings()
