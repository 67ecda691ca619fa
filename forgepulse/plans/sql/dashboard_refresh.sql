SELECT 'overview_stats' AS view_name, count(*) AS row_count, NULL AS leader FROM {{overview_stats}}
UNION ALL
SELECT 'language_timeline', count(*), arg_min(language, position) FROM {{language_timeline}}
UNION ALL
SELECT 'language_share', count(*), arg_min(language, position) FROM {{language_share}}
UNION ALL
SELECT 'repo_leaderboard', count(*), arg_min(repo_name, position) FROM {{repo_leaderboard}}
UNION ALL
SELECT 'topic_share', count(*), arg_min(topic, position) FROM {{topic_share}}
UNION ALL
SELECT 'growth_leaders', count(*), arg_min(language, position) FROM {{growth_leaders}}
UNION ALL
SELECT 'avg_star_leaders', count(*), arg_min(language, position) FROM {{avg_star_leaders}}
UNION ALL
SELECT 'total_star_leaders', count(*), arg_min(language, position) FROM {{total_star_leaders}}
UNION ALL
SELECT 'activity_leaderboard', count(*), arg_min(repo_name, position) FROM {{activity_leaderboard}}
UNION ALL
SELECT 'health_leaders', count(*), arg_min(language, position) FROM {{health_leaders}}
UNION ALL
SELECT 'ecosystem_radar', count(*), arg_min(language, position) FROM {{ecosystem_radar}}
