-- uses: listed_postings
SELECT * FROM listed_postings
