"""Read source tables and publish results atomically, so readers never see partial output."""
