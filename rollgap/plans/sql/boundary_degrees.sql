SELECT x1 AS lon, y1 AS lat FROM boundary_vertices WHERE layer != 'precinct'
