SELECT bbid, exported_at, sub_items, coalesce(len(pieces), 0)::INTEGER AS n_pieces,
    pieces[1] AS sub_item_0, pieces[2] AS sub_item_1, pieces[3] AS sub_item_2,
    pieces[4] AS sub_item_3, pieces[5] AS sub_item_4, pieces[6] AS sub_item_5,
    CASE WHEN len(pieces) > 6 THEN array_to_string(pieces[7:], '; ') END AS further_items
FROM (SELECT *, string_split(sub_items, '; ') AS pieces FROM block_snapshots)
