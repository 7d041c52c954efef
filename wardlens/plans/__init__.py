"""Multi-step write jobs: reset, load, merge, publish, export, and the refresh that orchestrates them."""
