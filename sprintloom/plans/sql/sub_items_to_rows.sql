SELECT bbid, exported_at, (generate_subscripts(pieces, 1) - 1)::INTEGER AS piece_index, unnest(pieces) AS sub_item
FROM (SELECT *, string_split(sub_items, '; ') AS pieces FROM block_snapshots)
