"""DataFrame transformations. They define no paths and write no outputs, though some checkpoint intermediate data."""
