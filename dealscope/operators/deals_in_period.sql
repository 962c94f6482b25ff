-- Deals closing in the third quarter of 2025.
SELECT * FROM deals WHERE close_date BETWEEN DATE '2025-07-01' AND DATE '2025-09-30'
