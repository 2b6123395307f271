WITH {{adjusted_arms}}
SELECT experiment_id, user_id, treated, outcome, adjusted_outcome FROM adjusted
