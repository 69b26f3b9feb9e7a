SELECT path, dims[1] = 6 AND dims[2] = 7 AND dims[3] = 5 AS grid_ok FROM image_headers WHERE len(dims) = 4
