-- needs: listener_artist_plays, listener_play_totals
SELECT listener, artist_id, share,
  CASE WHEN max(share) OVER w = min(share) OVER w THEN 1.0
       ELSE (share - min(share) OVER w) / (max(share) OVER w - min(share) OVER w) END AS affinity
FROM (SELECT a.listener, a.artist_id, CAST(a.plays AS DOUBLE) / t.plays AS share
      FROM listener_artist_plays a JOIN listener_play_totals t ON t.listener = a.listener)
WINDOW w AS (PARTITION BY listener)
