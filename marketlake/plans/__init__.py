"""Reports, the warehouse refresh and analytical jobs built on the star schema."""
