"""Writers: the fact store, the enriched warehouse table, the raw archive, quarantine and current counts."""
