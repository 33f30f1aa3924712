SELECT assessment_level_id, grading_group, score_min, score_max, grading_group_key
FROM grading_groups
