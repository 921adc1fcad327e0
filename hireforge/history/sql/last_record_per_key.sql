SELECT * FROM last_raw_hires
