"""Product matching, classification and pricing models fitted to the feed."""
