"""Jobs that change the vendor registry."""
