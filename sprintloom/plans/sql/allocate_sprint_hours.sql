-- uses: allocated_items
SELECT * EXCLUDE (sprint_num, num_weeks, category_id) FROM allocated_items
