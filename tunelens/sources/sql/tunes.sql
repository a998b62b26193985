-- uses: flat_events
SELECT * FROM flat_events WHERE delivery_medium = 'IP' AND asset_class = 'LINEAR_TV'
