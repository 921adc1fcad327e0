SELECT * FROM replayed_hires
