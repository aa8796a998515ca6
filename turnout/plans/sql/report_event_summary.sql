-- uses: event_summary
SELECT tag, city, date,
       format('TAG : {},      CITY : {},      DATE : {},      ATTENDS : {},        TOKEN_MAP : {}',
              tag, city, date, attends, ltrim(top_tokens || ' ')) AS value
FROM event_summary
