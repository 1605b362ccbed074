SELECT species, prediction, count(*)::BIGINT AS count FROM ({specimen_rule_predictions}) GROUP BY species, prediction
