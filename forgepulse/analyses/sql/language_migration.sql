WITH favourites AS (
    SELECT username, year, language
    FROM {{analysed_events}}
    GROUP BY username, year, language
    QUALIFY row_number() OVER (PARTITION BY username, year ORDER BY count(*) DESC, language) = 1
)
SELECT this.year, prev.language AS from_language, this.language AS to_language, count(*) AS users,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY this.year, prev.language) AS share_pct
FROM favourites this
JOIN favourites prev ON prev.username = this.username AND prev.year = this.year - 1
GROUP BY this.year, prev.language, this.language
