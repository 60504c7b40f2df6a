SELECT userid, movieid, rating, timestamp FROM ratings
