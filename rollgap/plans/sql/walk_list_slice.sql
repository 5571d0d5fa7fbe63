SELECT * FROM paged_walk_list WHERE page_no = 0
