"""Weather and station reports, implemented as DataFrame transformations."""
