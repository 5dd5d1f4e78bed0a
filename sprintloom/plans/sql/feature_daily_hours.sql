-- uses: item_days
SELECT * EXCLUDE (dataset) RENAME (item_value AS business_value) FROM item_days WHERE dataset = 'features'
