-- Administered over shipped doses per location and date.
SELECT location, date, max(total_vaccinations) AS total_vaccinations,
       max(total_distributed) AS total_distributed,
       CASE WHEN max(total_distributed) = 0 THEN NULL
            ELSE max(total_vaccinations)::DOUBLE / max(total_distributed)::DOUBLE END AS share_doses_used
FROM vaccinations GROUP BY location, date
HAVING max(total_vaccinations) IS NOT NULL AND max(total_distributed) IS NOT NULL
