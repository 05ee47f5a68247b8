-- Each bank record's side and, on the training side, its fold.
SELECT id,
       CASE WHEN ('0x' || md5('split:' || id)[:8])::BIGINT / 4294967296.0 < 0.7 THEN 'train' ELSE 'test' END AS side,
       CASE WHEN side = 'train' THEN (('0x' || md5('fold:' || id)[:8])::BIGINT / 4294967296.0 >= 0.5)::INTEGER END AS fold
FROM bank_contacts
