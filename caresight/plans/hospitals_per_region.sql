SELECT region, count(hospital) AS n_hospitals FROM hospitals GROUP BY region
