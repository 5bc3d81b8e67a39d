"""DataFrame-to-DataFrame operators of the fleet jobs."""
