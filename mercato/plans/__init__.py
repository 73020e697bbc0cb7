"""The warehouse jobs, layer by layer, and the runs that chain them."""
