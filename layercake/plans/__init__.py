"""Whole refresh jobs: write each layer, gate it, and withhold what depends on a failure."""
