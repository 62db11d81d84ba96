"""End-to-end pipelines for nightly runs, backfills and reruns, composed of sources, loads and rules."""
