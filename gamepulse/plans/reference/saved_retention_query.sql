SELECT * FROM {{cohort_retention}} WHERE first_date BETWEEN DATE '2026-03-02' AND DATE '2026-03-29'
