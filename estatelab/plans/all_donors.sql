-- Donors and scaling statistics: every valid row.
, donor_pool AS (SELECT * FROM flagged WHERE valid)
