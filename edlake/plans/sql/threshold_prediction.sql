SELECT score, admitted, prediction FROM stand_in
