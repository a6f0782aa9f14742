"""Health checks for the feeds and layers, implemented as pure transformations."""
