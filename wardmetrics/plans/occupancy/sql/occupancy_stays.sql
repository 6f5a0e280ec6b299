SELECT n::INT AS study_year, file_year, facility_id, stay_id, admit_date, discharge_date,
       nullif(regexp_extract(admit_text, '^.{4}([0-9]{4})', 1, 's'), '')::INT AS entry_year,
       nullif(regexp_extract(discharge_text, '^.{4}([0-9]{4})', 1, 's'), '')::INT AS exit_year,
       (discharge_date - admit_date)::INT AS stay_nights,
       len([day FOR day IN range(make_date(n, 1, 1), make_date(n + 1, 1, 1), INTERVAL 1 DAY)
            IF day >= admit_date AND day < discharge_date])::INT AS nights_in_year
FROM range(2018, 2024) years (n)
JOIN stay_links ON file_year = n OR (file_year = n + 1 AND year(admit_date) <= n)
