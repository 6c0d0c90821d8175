"""Reports built on the operators: feed quality, places, traffic, accidents and dispatch."""
