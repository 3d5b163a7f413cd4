"""Municipality data: the registry, published lists, and areas that are comparable over time."""
