"""Table builds of the three layers, checks and reports, as DataFrame-to-DataFrame functions."""
