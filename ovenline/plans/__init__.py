"""Jobs over a folder of raw tables: single reports, the full refresh and incremental updates."""
