-- uses: member_features, single_feature_members
SELECT *
FROM member_features
ANTI JOIN single_feature_members USING (feature_level, soar_no, season1, member_id)
WHERE unitqty BETWEEN 1 AND 20
