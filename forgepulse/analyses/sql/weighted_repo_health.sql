SELECT event_id, repo_name, language, stars, forks, open_issues,
       0.4::DOUBLE * stars + 0.3::DOUBLE * forks + 0.3::DOUBLE * open_issues AS health_score
FROM {{analysed_events}}
ORDER BY health_score DESC NULLS LAST, event_id
