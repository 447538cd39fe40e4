-- Records whose position is not empty.
SELECT * FROM players WHERE position <> ''
