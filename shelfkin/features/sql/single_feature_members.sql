-- uses: member_features
SELECT feature_level, soar_no, season1, member_id
FROM member_features
WHERE unitqty > 0 AND member_id IS NOT NULL
GROUP BY ALL
HAVING count(*) = 1
