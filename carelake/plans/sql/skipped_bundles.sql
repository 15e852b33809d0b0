-- uses: judged_bundles
SELECT bundle_id, patient_id, outcome AS reason FROM judged_bundles WHERE outcome <> 'ok'
