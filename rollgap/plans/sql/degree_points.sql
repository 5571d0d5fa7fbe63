-- Every longitude and latitude that an address or a voter can have.
SELECT oa_lon AS lon, oa_lat AS lat FROM address_points
UNION SELECT ss_lon, ss_lat FROM postal_directory
UNION SELECT ss_lon, ss_lat FROM geocode_cache
