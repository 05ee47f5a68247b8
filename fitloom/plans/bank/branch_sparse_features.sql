-- The non-zero entries of vectors with a slot for each branch, each job and six numbers.
WITH kept AS (
    SELECT * FROM bank_contacts WHERE COLUMNS('^(branch_id|job|age|balance|duration|campaign|pdays|previous)$') IS NOT NULL
), branches AS (
    SELECT branch_id, row_number() OVER (ORDER BY count(*) DESC, branch_id::VARCHAR) - 1 AS place,
           count(*) OVER () - 1 AS width
    FROM kept GROUP BY branch_id
), jobs AS (
    SELECT job, row_number() OVER (ORDER BY count(*) DESC, job) - 1 AS place, count(*) OVER () - 1 AS width
    FROM kept GROUP BY job
), entries AS (
    SELECT id, b.width + j.width + 6 AS slot_count,
           [b.place, b.width + j.place] || range(slot_count - 6, slot_count) AS places,
           [(b.place < b.width)::INTEGER, (j.place < j.width)::INTEGER,
            age, balance, duration, campaign, pdays, previous] AS numbers
    FROM kept JOIN branches b USING (branch_id) JOIN jobs j USING (job)
)
SELECT id, slot_count::INTEGER AS slot_count, list_where(places, [n <> 0 FOR n IN numbers])::INTEGER[] AS slots,
       [n::DOUBLE FOR n IN numbers IF n <> 0] AS slot_values
FROM entries
