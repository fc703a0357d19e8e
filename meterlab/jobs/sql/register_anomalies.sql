-- Register rollbacks and jumps.
-- uses: home_clean_energy
SELECT row_id, home_id, ts, if(raw_energy < 0, 'rollback', 'jump') AS kind, raw_energy, energy
FROM home_clean_energy WHERE raw_energy < 0 OR raw_energy - energy > 1e-6
