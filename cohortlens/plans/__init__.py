"""Study configuration, the whole-request run, and the ready-made queries."""
