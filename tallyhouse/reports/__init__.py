"""The four standard sales reports, their enrichment joins, and additional revenue breakdowns and trends."""
