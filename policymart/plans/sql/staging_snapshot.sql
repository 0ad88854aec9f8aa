SELECT * REPLACE (make_timestamp(epoch_us(landed_at)) AS landed_at) FROM raw_events
