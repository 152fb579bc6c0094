"""DuckDB statements that state what some jobs return, over the input tables
registered as views under their names. Tests run them next to the Spark jobs
and compare the results."""

# Country code of each distinct raw headquarters country text.
COUNTRY_NORMALIZE_SQL = """
WITH t AS (SELECT hq_country FROM registry_raw UNION SELECT hq_country FROM directory_raw)
SELECT hq_country,
  CASE
    WHEN lower(trim(hq_country)) IN ('united states', 'usa', 'us', 'u.s.', 'u.s.a.', 'america') THEN 'US'
    WHEN lower(trim(hq_country)) IN ('united kingdom', 'uk', 'u.k.', 'great britain', 'britain',
                                     'england', 'scotland', 'wales', 'northern ireland') THEN 'UK'
    WHEN lower(trim(hq_country)) IN ('canada', 'ca') THEN 'CA'
    WHEN lower(trim(hq_country)) IN ('australia', 'au', 'aus') THEN 'AU'
    WHEN trim(hq_country) IN ('AL','AK','AZ','AR','CA','CO','CT','DE','FL','GA','HI','ID','IL','IN',
      'IA','KS','KY','LA','ME','MD','MA','MI','MN','MS','MO','MT','NE','NV','NH','NJ','NM','NY','NC',
      'ND','OH','OK','OR','PA','RI','SC','SD','TN','TX','UT','VT','VA','WA','WV','WI','WY','DC') THEN 'US'
    WHEN trim(hq_country) IN ('AB','BC','MB','NB','NL','NS','NT','NU','ON','PE','QC','SK','YT') THEN 'CA'
  END AS country
FROM t WHERE hq_country IS NOT NULL
"""

# Integer bounds of each distinct headcount bucket text.
HEADCOUNT_BANDS_SQL = """
WITH t AS (SELECT employee_range AS bucket FROM registry_raw UNION SELECT team_size FROM directory_raw),
p AS (SELECT bucket, trim(replace(bucket, ',', '')) AS s FROM t WHERE bucket IS NOT NULL),
n AS (SELECT bucket, s, regexp_extract_all(s, '[0-9]+') AS nums FROM p)
SELECT bucket,
  CASE WHEN s = '' THEN NULL WHEN len(nums) >= 1 THEN TRY_CAST(nums[1] AS INTEGER) END AS headcount_min,
  CASE WHEN s = '' THEN NULL
       WHEN s LIKE '%+' AND len(nums) >= 1 THEN 999999
       WHEN len(nums) >= 2 THEN TRY_CAST(nums[2] AS INTEGER)
       WHEN len(nums) = 1 THEN TRY_CAST(nums[1] AS INTEGER) END AS headcount_max
FROM n
"""

# Recent job postings (30 days before 2026-09-11, or later) with an outbound title.
JOB_FILTER_SQL = """
WITH j AS (SELECT DISTINCT seq, companyUrl, title, postedDate, url FROM job_postings),
d AS (SELECT *, TRY_CAST(substr(postedDate, 1, 10) AS DATE) AS posted_date, lower(title) AS t FROM j)
SELECT seq, companyUrl AS company_url, title, posted_date, url,
  (t LIKE '%sdr%' OR t LIKE '%bdr%' OR t LIKE '%sales development%'
   OR t LIKE '%business development representative%' OR t LIKE '%outbound%') AS is_core
FROM d
WHERE posted_date >= DATE '2026-08-12'
  AND (t LIKE '%sales development representative%' OR t LIKE '%sdr%'
       OR t LIKE '%business development representative%' OR t LIKE '%bdr%' OR t LIKE '%outbound%'
       OR t LIKE '%growth%' OR t LIKE '%gtm%' OR t LIKE '%go to market%')
"""

# Listing caps: each category's target split evenly over its country strata.
QUOTA_ALLOCATE_SQL = """
WITH s AS (SELECT DISTINCT category, listing_country FROM directory_raw
           WHERE category IS NOT NULL AND listing_country IS NOT NULL),
c AS (SELECT count(DISTINCT category) AS ncat FROM s),
t AS (SELECT s.category, s.listing_country,
        CASE s.category WHEN 'digital-marketing' THEN 1600 WHEN 'lead-generation' THEN 1600
                        WHEN 'sales-consulting' THEN 800 ELSE 4000 // c.ncat END AS tgt,
        row_number() OVER (PARTITION BY s.category ORDER BY s.listing_country) - 1 AS i,
        count(*) OVER (PARTITION BY s.category) AS n
      FROM s, c)
SELECT category, listing_country, CAST(tgt // n + CASE WHEN i < tgt % n THEN 1 ELSE 0 END AS INTEGER) AS cap
FROM t
"""

# Normalised company-page slug of each distinct posting company URL.
PROFILE_KEYS_SQL = """
WITH u AS (SELECT DISTINCT companyUrl AS company_url FROM job_postings WHERE companyUrl IS NOT NULL),
s AS (SELECT company_url,
        regexp_replace(lower(regexp_extract(company_url, '/company/([^/?#]*)', 1)), '[^a-z0-9]', '', 'g') AS a
      FROM u)
SELECT company_url,
  NULLIF(regexp_replace(a, '(inc|llc|ltd|limited|co|corp|company|group|hq|the)+$', ''), '') AS company_slug
FROM s
"""

# Fit score 0-4 of every (source, seq) company row.
COMPANY_PRIORITY_SQL = """
WITH r AS (SELECT DISTINCT seq, employee_range AS hc, revenue_range, last_funding_type FROM registry_raw),
d AS (SELECT DISTINCT seq, team_size AS hc, review_count FROM directory_raw),
u AS (SELECT 'registry' AS source, seq, hc, trim(revenue_range) AS rev,
             (last_funding_type IS NOT NULL AND trim(last_funding_type) <> '') AS fund,
             CAST(NULL AS DOUBLE) AS reviews FROM r
      UNION ALL
      SELECT 'directory', seq, hc, NULL, false, TRY_CAST(trim(review_count) AS DOUBLE) FROM d),
n AS (SELECT *, trim(replace(hc, ',', '')) AS s, regexp_extract_all(trim(replace(hc, ',', '')), '[0-9]+') AS nums
      FROM u),
b AS (SELECT *,
        CASE WHEN s IS NULL OR s = '' THEN NULL WHEN len(nums) >= 1 THEN TRY_CAST(nums[1] AS INTEGER) END AS lo,
        CASE WHEN s IS NULL OR s = '' THEN NULL
             WHEN s LIKE '%+' AND len(nums) >= 1 THEN 999999
             WHEN len(nums) >= 2 THEN TRY_CAST(nums[2] AS INTEGER)
             WHEN len(nums) = 1 THEN TRY_CAST(nums[1] AS INTEGER) END AS hi,
        CASE rev WHEN 'Less than $1M' THEN 0 WHEN '$1M to $10M' THEN 1000000
                 WHEN '$10M to $50M' THEN 10000000 WHEN '$50M to $100M' THEN 50000000 END AS rlo,
        CASE rev WHEN 'Less than $1M' THEN 1000000 WHEN '$1M to $10M' THEN 10000000
                 WHEN '$10M to $50M' THEN 50000000 WHEN '$50M to $100M' THEN 100000000 END AS rhi
      FROM n)
SELECT source, seq, CAST(
    (CASE WHEN lo >= 11 AND hi <= 200 THEN 2 WHEN hi >= 11 AND lo <= 200 THEN 1 ELSE 0 END)
  + (CASE WHEN rlo >= 500000 AND rhi <= 20000000 THEN 1 ELSE 0 END)
  + (CASE WHEN source = 'registry' AND fund THEN 1 ELSE 0 END)
  + (CASE WHEN source = 'directory' AND trunc(reviews) >= 5 THEN 1 ELSE 0 END) AS INTEGER) AS priority_score
FROM b
"""

# Distinct listings taken per stratum up to its cap, first 4000 by arrival.
QUOTA_SAMPLE_SQL = """
WITH rows AS (SELECT DISTINCT seq, directory_url, category, listing_country FROM directory_raw),
l AS (SELECT directory_url, min(seq) AS seq FROM rows
      WHERE directory_url IS NOT NULL AND trim(directory_url) <> '' GROUP BY directory_url),
f AS (SELECT l.directory_url, l.seq, r.category, r.listing_country FROM l JOIN rows r ON r.seq = l.seq),
caps AS (""" + QUOTA_ALLOCATE_SQL + """),
ranked AS (SELECT f.*, row_number() OVER (PARTITION BY category, listing_country ORDER BY seq) AS rn FROM f),
taken AS (SELECT ranked.* FROM ranked JOIN caps USING (category, listing_country) WHERE rn <= cap)
SELECT directory_url, seq, category, listing_country FROM taken ORDER BY seq LIMIT 4000
"""


# Social posts about cold-email pain (HIGH) or outbound intent (MED).
POST_CLASSIFY_SQL = """
WITH p AS (SELECT DISTINCT seq, query, content, postedAt, linkedinUrl, shareLinkedinUrl FROM social_posts),
t AS (SELECT *, lower(content) AS c,
        (contains(c, 'cold email')
         OR contains(c, 'cold outreach')
         OR contains(c, 'deliverabilit')
         OR contains(c, 'email warm')
         OR contains(c, 'inbox placement')
         OR contains(c, 'spam folder')
         OR contains(c, 'sender reputation')
         OR contains(c, 'domain reputation')
         OR contains(c, 'bounce rate')
         OR contains(c, 'open rate')
         OR contains(c, 'reply rate')
         OR contains(c, 'email sequenc')
         OR contains(c, 'cold call')
         OR contains(c, 'email warmup')
         OR contains(c, 'land in the inbox')
         OR contains(c, 'primary inbox')) AS high,
        (contains(c, 'prospect')
         OR contains(c, 'pipeline generation')
         OR contains(c, 'sales engagement')
         OR contains(c, 'scaling sales')
         OR contains(c, 'scaling outbound')
         OR contains(c, 'book meetings')
         OR contains(c, 'booking meetings')
         OR contains(c, 'book more meetings')
         OR contains(c, 'booking more meetings')
         OR contains(c, 'sales development')
         OR contains(c, 'lead generation')
         OR contains(c, 'sales cadence')
         OR contains(c, 'outreach sequence')
         OR regexp_matches(lower(content), '\\b(outbound|sdr|bdr|gtm)\\b')
         OR regexp_matches(lower(content), 'go[ -]to[ -]market')) AS med
      FROM p)
SELECT seq, query.targetUrl AS target_url, CASE WHEN high THEN 'HIGH' ELSE 'MED' END AS tier,
  substr(postedAt.date, 1, 10) AS post_date, coalesce(linkedinUrl, shareLinkedinUrl) AS post_url,
  replace(substr(content, 1, 200), chr(10), ' ') AS snippet
FROM t WHERE coalesce(high, false) OR coalesce(med, false)
"""
