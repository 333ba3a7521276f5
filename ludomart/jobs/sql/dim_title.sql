SELECT title, min(developer) AS developer FROM $silver GROUP BY title
