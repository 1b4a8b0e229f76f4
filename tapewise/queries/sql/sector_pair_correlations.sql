SELECT symbol_a, symbol_b, sector_id, common_windows, correlation FROM peer_correlations
