"""DataFrame transformations. These do not read source tables or publish outputs."""
