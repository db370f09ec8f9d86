"""Jobs that validate, explore and publish the archive of recordings."""
