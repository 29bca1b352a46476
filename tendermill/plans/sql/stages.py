"""Reference SQL for the end-to-end jobs whose output can be expressed in SQL."""

from tendermill.plans.sql.reports import MASTER_REPORT
from tendermill.plans.sql.shared import divide_half_up, mean, percent, build_statement

PUBLISH_REPORTS = MASTER_REPORT

PUBLISH_WEEKLY_BRIEFINGS = build_statement(f"""
    WITH weeks AS (
        SELECT week, row_number() OVER (ORDER BY week) AS edition
        FROM (
            SELECT DISTINCT date_trunc('week', scraped_at)::DATE AS week
            FROM (SELECT scraped_at FROM listings UNION SELECT scraped_at FROM evaluations))
        WHERE week IS NOT NULL),
    listed AS (SELECT week, ministry FROM listings JOIN weeks ON coalesce(scraped_at < week + 7, true)),
    entered AS MATERIALIZED (
        SELECT week, bid_id, vendor_name, vendor_rank, financially_qualified, awarded_flag,
            if(financially_qualified AND quoted_price > 0, quoted_price, NULL) AS price
        FROM evaluations JOIN weeks ON coalesce(scraped_at < week + 7, true)),
    judged AS (
        SELECT week, count(*) AS entries, count(price) AS priced,
            sum((vendor_name IS NOT NULL)::INT) FILTER (financially_qualified) AS finalists,
            {percent("max(price) - min(price)", "min(price)", 2)} AS spread,
            (priced = 1)::INT + (priced IN (1, 2))::INT + (count(DISTINCT price) < priced)::INT + (spread > 100)::INT
                + (priced > 0 AND count(*) FILTER (vendor_rank = 'L1') = 0)::INT AS raised
        FROM entered WHERE bid_id IS NOT NULL GROUP BY week, bid_id),
    figures AS (
        SELECT week, edition, {mean("finalists")} AS rivals, coalesce(sum(raised), 0) AS flags,
            CASE WHEN week IN (SELECT week FROM entered WHERE price > 0)
                THEN coalesce({divide_half_up("sum(spread * entries)", "sum(entries)")}, 0) END AS mean_spread,
            (SELECT count(*) FROM listed WHERE listed.week = weeks.week) AS total_bids_analyzed,
            (SELECT count(DISTINCT vendor_name) FROM entered WHERE entered.week = weeks.week) AS total_unique_vendors
        FROM weeks LEFT JOIN judged USING (week) GROUP BY week, edition),
    findings AS (
        SELECT * FROM figures JOIN (
            SELECT week, finding, subject, count(*)::DOUBLE AS value, NULL AS verdict,
                row_number() OVER (PARTITION BY week, finding ORDER BY value DESC, subject)::INT AS rank
            FROM (
                SELECT week, 'top_winner' AS finding, vendor_name AS subject FROM entered WHERE awarded_flag
                UNION ALL SELECT week, 'top_participant', vendor_name FROM entered
                UNION ALL SELECT week, 'top_ministry', ministry FROM listed)
            WHERE subject IS NOT NULL GROUP BY 1, 2, 3 QUALIFY rank <= if(finding = 'top_ministry', 1, 5)
            UNION ALL SELECT week, 'competition', NULL, rivals, if(rivals >= 3, 'healthy', 'low'), 1 FROM figures
            UNION ALL SELECT week, 'pricing', NULL, mean_spread, if(mean_spread < 50, 'competitive', 'abnormal'), 1
                FROM figures
            UNION ALL SELECT week, 'risk', NULL, flags, if(flags > 5, 'HIGH', if(flags > 1, 'MEDIUM', 'LOW')), 1
                FROM figures) USING (week))
    SELECT own.week, own.finding, own.rank, own.subject, own.value, own.verdict, earlier.rank AS previous_rank,
        earlier.value AS previous_value, own.total_bids_analyzed, own.total_unique_vendors
    FROM findings own LEFT JOIN findings earlier
        ON earlier.edition = own.edition - 1 AND earlier.finding = own.finding
            AND earlier.subject IS NOT DISTINCT FROM own.subject""")
