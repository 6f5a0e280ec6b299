-- uses: bed_occupancy_daily
SELECT * FROM bed_occupancy_daily
