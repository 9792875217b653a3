-- Each statistics message's first entry with each label.
SELECT *
FROM moving_entries
QUALIFY row_number() OVER (PARTITION BY msg_offset, window_label ORDER BY position) = 1
