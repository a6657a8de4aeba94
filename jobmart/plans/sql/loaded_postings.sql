-- uses: feed_winners
SELECT * FROM vacantes ANTI JOIN feed_winners USING (codigo_vacante)
UNION ALL
SELECT * EXCLUDE (run, page, pos), TIMESTAMPTZ '2026-05-13 00:00:00+00' FROM feed_winners
