-- uses: study_population, person_conditions, category_weights
SELECT person_id, count(category)::INT AS condition_count, coalesce(sum(weight), 0)::INT AS score
FROM (SELECT DISTINCT person_id FROM study_population)
LEFT JOIN person_conditions USING (person_id)
LEFT JOIN category_weights USING (category)
GROUP BY person_id
