SELECT * FROM (${header_cells})
