SELECT *,
       coalesce(patient_id NOT IN ('xxxxxxxxxxxxxxxxx', 'BXXXXXXXXXXXXXXXX'), false) AS usable,
       coalesce(nir_ret = '0' AND nai_ret = '0' AND sex_ret = '0' AND sej_ret = '0'
                AND fho_ret = '0' AND pms_ret = '0', false) AS chained,
       coalesce(nai_ret = '0' AND sex_ret = '0' AND sej_ret = '0' AND fho_ret = '0'
                AND art_51_ret = '0' AND coh_nai_ret = '0' AND coh_sex_ret = '0'
                AND eta_num_ret = '0' AND hos_nne_ret = '0' AND num_dat_at_ret = '0'
                AND org_cpl_num_ret = '0' AND rng_ben_ret = '0' AND rng_nai_ret = '0'
                AND sej_mer_ret = '0', false) AS valid,
       facility_id IN (SELECT code FROM code_lists WHERE list_name = 'duplicate_facility') AS copied
FROM stay_links
