"""Stages of the unregistered homes pipeline. Stages are evaluated lazily, so each job runs only those it needs."""

from __future__ import annotations

from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollgap.functions.keys import RuleSet, get_rule_set
from rollgap.functions.projection import STATE_GRID, WGS84
from rollgap.operators import addresses, density, homes, linkage, voters
from rollgap.operators.abridging import compact_derived_columns, compact_keyed_rows
from rollgap.operators.addresses import ADDRESS_COLUMNS
from rollgap.operators.areas import AreaIndex
from rollgap.operators.cluster_stats import cluster_sizes
from rollgap.operators.clustering import cluster_points
from rollgap.operators.geometry import (
    reproject,
    set_srid,
    with_projected_coords,
    with_points,
)
from rollgap.operators.lookups import (
    REQUEST_COLUMNS,
    Provider,
    select_best_candidates,
    directory_provider,
)
from rollgap.operators.membership import (
    has_unique_ids,
    filter_by_ids,
    bloom_prefilter,
    with_first_label,
)
from rollgap.plans.stages import Stages, stage
from rollgap.runtime import materialize_with_metrics, repartition_small_scan, union_all
from rollgap.sources.geo_tables import declare_geometry
from rollgap.sources.lookup_cache import LookupCache
from rollgap.sources.service import ServiceProvider

_SPATIAL_INDEXES = ("zip_index", "district_index", "precinct_index")

# (stage, outcome expression) pairs in reverse pipeline order. An address gets the outcome of the last stage it reached.
_ADDRESS_OUTCOMES = (
    ("unregistered_homes", "'unregistered'"),
    (
        "judged_addresses",
        "if(join_mask = 1, 'near_voter', coalesce(status_fault, 'no_precinct'))",
    ),
    ("leftover_addresses", "'fuzzy_match'"),
    ("selected_addresses", "'exact_match'"),
    ("prepared_addresses", "'outside_districts'"),
)


class PipelineRun(Stages):
    """A single pipeline run from raw inputs to homes, clusters and heat map, using one set of parameters."""

    @property
    def rules(self) -> RuleSet:
        """The rule set used to normalize address keys."""
        return get_rule_set(self.settings.rules)

    def variant(
        self, name: str, keep: tuple[str, ...] = (), **overrides: Any
    ) -> PipelineRun:
        """Create a run over the same districts with overridden settings and its own subfolder for tables and caches."""
        settings = replace(
            self.settings,
            out_dir=f"{self.warehouse.folder.path}/variants/{name}",
            **overrides,
        )
        variant_run = PipelineRun(self.spark, self.inputs.folder.path, settings, keep)
        variant_run._values.update(zip(_SPATIAL_INDEXES, self.need(*_SPATIAL_INDEXES)))
        return variant_run

    # Boundaries

    @stage
    def zip_boundaries(self) -> DataFrame:
        """ZIP area boundaries. The source coordinates are NAD83 degrees, treated as equivalent to WGS84."""
        return declare_geometry(
            set_srid(self.inputs.layer("zip"), WGS84), "multipolygon", WGS84
        )

    @stage
    def district_boundaries(self) -> DataFrame:
        """All district boundaries. As with the ZIP areas, NAD83 coordinates are treated as WGS84."""
        return declare_geometry(
            set_srid(self.inputs.layer("district"), WGS84), "multipolygon", WGS84
        )

    @stage
    def precinct_boundaries(self) -> DataFrame:
        """Precinct boundaries in WGS84. ``grid_geom`` keeps the exact geometry in metres, where edges are straight."""
        precincts_df = self.inputs.layer("precinct").withColumn(
            "grid_geom", col("geom")
        )
        return declare_geometry(reproject(precincts_df, WGS84), "polygon", WGS84)

    @stage
    def chosen_districts(self) -> DataFrame:
        """The selected districts, which are those covered by the voter files."""
        return self.district_boundaries.filter(
            col("geoid").isin(list(self.settings.districts))
        )

    @stage
    def zip_index(self) -> AreaIndex:
        """Spatial index of ZIP areas, queried by longitude and latitude."""
        return AreaIndex(self.zip_boundaries, "zcta5ce10", WGS84)

    @stage
    def district_index(self) -> AreaIndex:
        """Spatial index of the selected districts, queried by longitude and latitude."""
        return AreaIndex(self.chosen_districts, "geoid", WGS84, cells_per_vertex=2)

    @stage
    def precinct_index(self) -> AreaIndex:
        """Spatial index of precincts, queried by state grid coordinates."""
        precincts_df = self.precinct_boundaries.selectExpr(
            "cntyvtd", "grid_geom AS geom", f"{STATE_GRID} AS srid"
        )
        return AreaIndex(precincts_df, "cntyvtd", STATE_GRID)

    # Voters

    @stage
    def prepared_voters(self) -> DataFrame:
        """All voter records with their address keys, flags and precinct key."""
        keyed_df = voters.with_voter_keys(self.inputs.voters(), self.rules)
        return voters.with_precinct_key(keyed_df, self.inputs.table("county_codes"))

    @stage
    def keyed_voters(self) -> DataFrame:
        """All voter records with at least their address keys and flags, for jobs that do not need county codes."""
        if "prepared_voters" in self.keep:
            return self.prepared_voters
        return voters.with_voter_keys(self.inputs.voters(), self.rules)

    @stage(reused=True)
    def voter_addresses(self) -> DataFrame:
        """Distinct voter addresses. Matching runs on these, so an address shared by many voters is processed once."""
        return voters.distinct_voter_addresses(self.keyed_voters)

    # Addresses

    @stage
    def raw_addresses(self) -> DataFrame:
        """Address rows as read from the source."""
        return repartition_small_scan(self.inputs.addresses())

    @stage
    def valid_addresses(self) -> DataFrame:
        """Valid address rows with a repaired postcode and an address key, before deduplication."""
        return addresses.clean_addresses(
            *self.need("raw_addresses", "zip_index"), self.rules
        )

    @stage
    def distinct_addresses(self) -> DataFrame:
        """Addresses deduplicated by key. Columns not needed for linkage are pruned unless this stage is persisted."""
        valid_df = self.valid_addresses
        if "distinct_addresses" not in self.keep:
            valid_df = valid_df.select(ADDRESS_COLUMNS)
        if "valid_addresses" not in self.keep:
            raw_key_expr = "concat(oa_number, ' ', oa_street, ' ', oa_postcode)"
            compact_df, restore_columns = compact_derived_columns(
                valid_df, {"oa_street_address": raw_key_expr}
            )
            materialized_df, _ = materialize_with_metrics(compact_df, deltas=True)
            valid_df = restore_columns(materialized_df)
        return addresses.dedupe_addresses(valid_df)

    @stage
    def prepared_addresses(self) -> DataFrame:
        """The cleaned address table."""
        return addresses.drop_suffix_streets(self.distinct_addresses)

    @stage
    def selected_addresses(self) -> DataFrame:
        """Cleaned addresses inside or on the boundary of a selected district."""
        prepared_df, district_index = self.need("prepared_addresses", "district_index")
        return district_index.clip(
            prepared_df.select(ADDRESS_COLUMNS), "oa_lon", "oa_lat", include_border=True
        )

    # Exact matching

    @stage(reused=True, n_placed_records="coalesce(sum(n_records), 0)")
    def key_matches(self) -> DataFrame:
        """Distinct voter addresses and selected addresses, outer joined on the address key."""
        return linkage.match_by_key(*self.need("voter_addresses", "selected_addresses"))

    @stage
    def leftover_addresses(self) -> DataFrame:
        """Selected addresses with no exact voter match. Reuses ``exact_pairs`` if persisted, to avoid matching again."""
        if "exact_pairs" in self.keep:
            return filter_by_ids(
                *self.need("selected_addresses", "exact_pairs"), "row_id", "left_anti"
            )
        return self.key_matches.filter("side = 'address'").select(ADDRESS_COLUMNS)

    @stage
    def leftover_voter_addresses(self) -> DataFrame:
        """Distinct voter addresses with no exact address match."""
        return self.key_matches.filter("side = 'voter'").drop("side", *ADDRESS_COLUMNS)

    @stage
    def exact_pairs(self) -> DataFrame:
        """Voter records joined to each selected address with the same key."""
        voters_df, addresses_df = self.need("keyed_voters", "selected_addresses")
        if "key_matches" in self.keep:
            matched_keys_df = self.key_matches.filter("side = 'both'").select(
                "vf_street_address"
            )
            voters_df = bloom_prefilter(
                voters_df, ["vf_street_address"], matched_keys_df
            )
            addresses_df = bloom_prefilter(
                addresses_df, ["upper(oa_street_address)"], matched_keys_df
            )
        return linkage.exact_pairs(voters_df, addresses_df).filter("row_id IS NOT NULL")

    @stage
    def leftover_voters(self) -> DataFrame:
        """Voter records with no exact address match."""
        if "exact_pairs" in self.keep and has_unique_ids(
            self.keyed_voters, "record_id"
        ):
            return filter_by_ids(
                self.keyed_voters, self.exact_pairs, "record_id", "left_anti"
            )
        return linkage.find_unmatched_voters(
            *self.need("keyed_voters", "selected_addresses")
        )

    # Fuzzy matching

    @stage(reused=True)
    def fuzzy_matches(self) -> DataFrame:
        """Each voter address with no exact match, with its best remaining candidate, score and ``accepted`` flag."""
        unmatched_dfs = self.need("leftover_voter_addresses", "leftover_addresses")
        return linkage.fuzzy_matches(
            *unmatched_dfs, self.settings.cutoff, self.settings.threshold
        )

    @stage
    def scored_voters(self) -> DataFrame:
        """Voter records with no exact match, joined to the fuzzy match result for their address."""
        return self._records_of(self.fuzzy_matches)

    @stage
    def fuzzy_voters(self) -> DataFrame:
        """Voter records with an accepted fuzzy match, joined to the matched address."""
        matched_addresses_df = linkage.prefilter_matched_addresses(
            *self.need("leftover_addresses", "fuzzy_matches")
        )
        return linkage.join_fuzzy_matches(
            self._scored_voters("accepted"), matched_addresses_df
        )

    @stage
    def unmatched_voters(self) -> DataFrame:
        """Voter records with neither an exact match nor an accepted fuzzy match."""
        return self._scored_voters("NOT accepted")

    def _scored_voters(self, condition: str) -> DataFrame:
        if "scored_voters" in self.keep:
            return self.scored_voters.filter(condition)
        return self._records_of(self.fuzzy_matches.filter(condition))

    def _records_of(self, matches_df: DataFrame) -> DataFrame:
        voters_df = bloom_prefilter(
            self.keyed_voters,
            ["vf_street_address"],
            matches_df.select("vf_street_address"),
        )
        return voters.join_by_address(
            voters_df, matches_df.drop("n_records", "first_record_id")
        )

    @stage
    def unmatched_voter_addresses(self) -> DataFrame:
        """Distinct addresses of the unmatched voters."""
        return self.fuzzy_matches.filter("NOT accepted")

    @stage(reused=True)
    def voterless_addresses(self) -> DataFrame:
        """Selected addresses with neither an exact voter match nor an accepted fuzzy match."""
        keep_rejected = self.settings.keep_rejected_claims
        unmatched_df, matches_df = self.need(
            "leftover_addresses", "scored_voters" if keep_rejected else "fuzzy_matches"
        )
        return linkage.voterless_addresses(unmatched_df, matches_df, keep_rejected)

    # Lookups

    @stage
    def provider(self) -> Provider:
        """The lookup provider: the live service if configured, otherwise the postal directory."""
        if self.settings.service is not None:
            return ServiceProvider(self.settings.service, self.warehouse)
        return directory_provider(self.inputs.table("postal_directory"))

    @stage
    def batch_provider(self) -> Provider:
        """Like ``provider``, but for small batches: directory responses are precomputed once and stored by key."""
        if self.settings.service is not None:
            return self.provider
        return self.lookup(
            "directory_answers",
            REQUEST_COLUMNS,
            lambda: select_best_candidates(self.inputs.table("postal_directory")),
        )

    @stage
    def validation_cache(self) -> LookupCache:
        """Persistent cache of address validation responses."""
        return LookupCache(
            self.warehouse, "validation_cache", self.inputs.optional("validation_cache")
        )

    @stage
    def geocode_cache(self) -> LookupCache:
        """Persistent cache of geocoding responses for voter addresses."""
        return LookupCache(
            self.warehouse, "geocode_cache", self.inputs.optional("geocode_cache")
        )

    @stage
    def validations(self) -> DataFrame:
        """The validation cache, refreshed to cover every selected address with no exact match."""
        return self._refreshed("validation_cache", "leftover_addresses")

    @stage
    def geocodes(self) -> DataFrame:
        """The geocode cache, refreshed to cover every unmatched voter."""
        return self._refreshed("geocode_cache", "unmatched_voter_addresses")

    def _refreshed(self, cache_stage: str, keys_stage: str) -> DataFrame:
        cache, keys_df, provider = self.need(cache_stage, keys_stage, "provider")
        cache.refresh(keys_df, provider, added_by=self.tag)
        return cache.read().withColumn(
            "looked_up", col("added_by").eqNullSafe(self.tag)
        )

    # Voter locations

    @stage
    def placements(self) -> DataFrame:
        """Distinct voter addresses with match tier and point. One that exactly matches two addresses appears twice."""
        geocodes_df = self.geocodes
        exact_df = self.key_matches.filter("side = 'both'")
        unmatched_df, matches_df = self.need("leftover_addresses", "fuzzy_matches")
        fuzzy_df = linkage.join_fuzzy_matches(
            matches_df, linkage.prefilter_matched_addresses(unmatched_df, matches_df)
        )
        return linkage.combine_tiers(
            exact_df, fuzzy_df, self.unmatched_voter_addresses, geocodes_df
        )

    @stage
    def voter_points(self) -> DataFrame:
        """Voter locations in state grid coordinates, with the lowest ``record_id`` for each voter address."""
        return with_projected_coords(self.placements, "lon", "lat").selectExpr(
            "first_record_id AS record_id", "x", "y"
        )

    @stage(n_without_point="count_if(lon IS NULL)")
    def located_voters(self) -> DataFrame:
        """All voter records with their match tier and point in degrees."""
        voters_df, placements_df = self.need("prepared_voters", "placements")
        attribute_columns = [
            "vf_voter_file_vanid",
            "vf_sex",
            "vf_age",
            "vf_street_address",
            "vf_multi_unit",
            "vf_cntyvtd",
        ]
        located_df = voters.join_by_address(
            voters_df.select("record_id", "vf_streetno", "vf_zip5", *attribute_columns),
            placements_df,
        )
        return with_points(
            located_df.select(
                "record_id", "row_id", "match_tier", "lon", "lat", *attribute_columns
            ),
            "lon",
            "lat",
        )

    @stage
    def located_voters_3081(self) -> DataFrame:
        """Located voters with their points reprojected to the state grid."""
        return declare_geometry(
            reproject(self.located_voters, STATE_GRID), "point", STATE_GRID
        )

    # Homes

    @stage(n_masked="count_if(join_mask = 1)")
    def masked_addresses(self) -> DataFrame:
        """Voterless addresses in state grid coordinates, flagged if a voter is within the masking distance."""
        return homes.mask_near_voters(
            *self.need("voterless_addresses", "voter_points"), self.settings.mask_metres
        )

    @stage
    def judged_addresses(self) -> DataFrame:
        """Masked addresses enriched with their delivery status."""
        return homes.with_delivery_status(*self.need("masked_addresses", "validations"))

    @stage
    def eligible_homes(self) -> DataFrame:
        """Homes with no matched or nearby voter that pass the delivery status filter."""
        return declare_geometry(
            homes.eligible_homes(self.judged_addresses), "point", STATE_GRID
        )

    @stage(reused=True)
    def unregistered_homes(self) -> DataFrame:
        """Eligible homes, with one row for each precinct that strictly contains the home."""
        eligible_df, precinct_index = self.need("eligible_homes", "precinct_index")
        compact_df, restore_columns = compact_keyed_rows(eligible_df)
        return restore_columns(
            precinct_index.join(compact_df, "x", "y", include_border=False)
        )

    def outcomes(self, df: DataFrame, *earlier_stages: tuple[str, str]) -> DataFrame:
        """Add ``outcome`` for rows in the cleaned addresses or ``earlier_stages``; see ``_ADDRESS_OUTCOMES``."""
        stage_outcomes_df = union_all(
            getattr(self, stage_name).selectExpr(
                "row_id", f"{priority} AS place", f"{outcome_expr} AS outcome"
            )
            for priority, (stage_name, outcome_expr) in enumerate(
                (*_ADDRESS_OUTCOMES, *earlier_stages)
            )
        )
        return with_first_label(df, stage_outcomes_df, "row_id", "outcome", "place")

    # Analysis

    @stage(reused=True)
    def labelled_homes(self) -> DataFrame:
        """Unregistered homes with their cluster label. Extra columns are pruned unless this stage is persisted."""
        homes_df = self.unregistered_homes
        if "labelled_homes" not in self.keep:
            homes_df = homes_df.select("row_id", "cntyvtd", "oa_lon", "oa_lat")
        compact_df, restore_columns = compact_keyed_rows(homes_df)
        return restore_columns(
            cluster_points(
                compact_df, "row_id", "oa_lon", "oa_lat", self.settings.min_cluster_size
            )
        )

    @stage
    def clusters(self) -> DataFrame:
        """The label and size of each cluster."""
        return cluster_sizes(self.labelled_homes)

    @stage
    def heat_map_grid(self) -> density.Grid:
        """The grid covering the eligible homes, in degrees."""
        grid_shape = self.settings.grid_rows, self.settings.grid_cols
        return density.build_covering_grid(
            self.eligible_homes, "oa_lon", "oa_lat", *grid_shape
        )

    @stage
    def heat_map_cells(self) -> DataFrame:
        """Grid cells where the smoothed log-density of eligible homes is positive."""
        cells_df = density.heat_map(
            self.eligible_homes,
            "oa_lon",
            "oa_lat",
            self.heat_map_grid,
            self.settings.smoothing,
        )
        return cells_df.filter("density > 0")
