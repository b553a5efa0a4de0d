"""DataFrame-to-DataFrame operators over positions, trips and zones."""
