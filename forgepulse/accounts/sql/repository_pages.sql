-- Each account's 100 most starred repositories.
SELECT *, row_number() OVER (
              PARTITION BY username ORDER BY coalesce(stargazers_count, 0) DESC, full_name
          )::INT AS position
FROM (SELECT DISTINCT * FROM account_repos)
QUALIFY position <= 100
