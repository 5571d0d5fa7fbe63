"""Default county codes, used when no county code table is available."""

# The Texas counties in congressional districts 10, 21 and 25, with their unpadded FIPS codes.
COUNTY_CODES = {
    "Austin": "15",
    "Bandera": "19",
    "Bastrop": "21",
    "Bell": "27",
    "Bexar": "29",
    "Blanco": "31",
    "Bosque": "35",
    "Burnet": "53",
    "Colorado": "89",
    "Comal": "91",
    "Coryell": "99",
    "Erath": "143",
    "Fayette": "149",
    "Gillespie": "171",
    "Hamilton": "193",
    "Harris": "201",
    "Hays": "209",
    "Hill": "217",
    "Johnson": "251",
    "Kendall": "259",
    "Kerr": "265",
    "Lampasas": "281",
    "Lee": "287",
    "Real": "385",
    "Somervell": "425",
    "Tarrant": "439",
    "Travis": "453",
    "Waller": "473",
    "Washington": "477",
}
